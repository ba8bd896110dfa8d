-- Each distinct return with the keys of its state and district.
SELECT DISTINCT return_id, year, total_ipc_crimes, filed_at, received_at,
       nullif(upper(regexp_replace(
           regexp_replace(state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS state_key,
       nullif(upper(regexp_replace(
           regexp_replace(district, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS district_key
FROM district_returns
