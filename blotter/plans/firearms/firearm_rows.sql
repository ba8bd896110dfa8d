-- The distinct rows of the firearm table, keyed and typed.
SELECT nullif(upper(regexp_replace(
           regexp_replace(area_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS state_key,
       year,
       victims_by_fire_arms::BIGINT AS victims,
       TRY_CAST(regexp_extract(victims_by_licensed_arms,
                               '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INTEGER)::BIGINT
           AS licensed,
       TRY_CAST(regexp_extract(victims_by_unlicensed_arms,
                               '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INTEGER)::BIGINT
           AS unlicensed
FROM (SELECT DISTINCT * FROM firearm_murders)
