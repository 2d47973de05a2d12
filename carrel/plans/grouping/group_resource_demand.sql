SELECT *, demand / sum(demand) OVER (PARTITION BY group_name, kind) AS share_of_group,
    demand / sum(demand) OVER (PARTITION BY kind, resource) AS share_of_resource
FROM (
    SELECT group_name, kind, resource, sum(amount / if(kind = 'room', 60, 1)) AS demand,
        count(DISTINCT user_id) AS users
    FROM resource_use JOIN patron_group USING (user_id) GROUP BY ALL
)
