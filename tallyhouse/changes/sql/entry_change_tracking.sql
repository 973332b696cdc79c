SELECT strftime(entry_created_at, '%Y-%m') AS year_month, count(*) AS entry_count,
       count(entry_updated_at) AS modified_count, count(entry_updated_at) / count(*) AS modified_share,
       median(date_diff('minute', entry_created_at, entry_updated_at)) FILTER (entry_updated_at >= entry_created_at)
           AS median_minutes_to_update
FROM ${silver_entries}
GROUP BY ALL
