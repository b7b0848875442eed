-- The current addresses without a machine that are NOT IN any gateway's list.
WITH newest AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM sync_messages
    WHERE kind = 'insert' AND row_id IS NOT NULL AND json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC) = 1
),
in_gateways AS (
    SELECT if(json_type(entry, 'PublicIp') = 'VARCHAR', entry ->> 'PublicIp', NULL)
    FROM (SELECT unnest(json_extract(doc, '$.nat_gateway_addresses[*]')) AS entry
          FROM newest WHERE table_name = 'cloud_gateways')
),
unassigned AS (
    SELECT row_id,
           if(json_type(doc, 'account_id') = 'VARCHAR', doc ->> 'account_id', NULL) AS account_id,
           if(json_type(doc, 'region') = 'VARCHAR', doc ->> 'region', NULL) AS region,
           if(json_type(doc, 'public_ip') = 'VARCHAR', doc ->> 'public_ip', NULL) AS public_ip
    FROM newest
    WHERE table_name = 'cloud_addresses'
        AND json_type(doc, 'instance_id') IS DISTINCT FROM 'VARCHAR'
)
FROM unassigned WHERE public_ip NOT IN (FROM in_gateways)
