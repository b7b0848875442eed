-- One row for each container in each machine's latest details.
WITH newest AS (
    SELECT arn, account_id, json_extract(TRY_CAST(details AS JSON), '$.containers[*]') AS items
    FROM instance_extracts WHERE arn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY arn ORDER BY seq DESC) = 1
)
SELECT arn, account_id, (number - 1)::INTEGER AS place,
       if(json_type(item, 'name') = 'VARCHAR', item ->> 'name', NULL) AS name,
       if(json_type(item, '$.env[0].name') = 'VARCHAR', item ->> '$.env[0].name', NULL)
           AS first_variable
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS number FROM newest)
