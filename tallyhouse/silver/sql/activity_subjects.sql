-- Each activity with the wording that it is matched to an expense by.
SELECT *,
       lower(trim(if(contains(activity, 'for'), activity[strpos(activity, 'for') + 4:], activity[4:]), ' ')) AS subject
FROM ${silver_activities}
