-- Each activity, with whether it is a visit, a creation or a modification.
SELECT *,
       regexp_matches(activity, '^(opened|logged) ') AS is_visit,
       starts_with(activity, 'created ') AS is_creation,
       regexp_matches(activity, '^(updated|deleted) ') AS is_modification
FROM ${silver_activities}
