-- Every usable date text of the records and the master, with its three readings.
WITH parts AS (
    SELECT date_published, unnest(regexp_extract(
        date_published,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(Z|([+-])(\d\d):(\d\d))?)?$',
        ['ymd', 'h', 'm', 's', 'fraction', 'zone', 'sign', 'zone_h', 'zone_m']))
    FROM (SELECT date_published FROM post_records UNION SELECT date_published FROM post_master)
), padded AS (
    SELECT *,
           ymd || 'T' || lpad(h, 2, '0') || ':' || lpad(m, 2, '0') || ':' || lpad(s, 2, '0') AS clock,
           '.' || rpad(fraction, 6, '0') AS micros,
           coalesce(try_cast(zone_h AS INT) * 60 + try_cast(zone_m AS INT), 0) AS zone_minutes
    FROM parts
    WHERE try_cast(ymd AS DATE) IS NOT NULL AND ymd >= '0001'
      AND h < '24' AND m < '60' AND s < '60' AND zone_h < '24' AND zone_m < '60'
)
SELECT date_published,
       clock || replace(micros, '.000000', '') || if(zone IN ('Z', '-00:00'), '+00:00', zone) AS iso_text,
       try_cast(ymd AS DATE) AS local_date,
       try_cast(clock || micros AS TIMESTAMP)
           + to_minutes(if(sign = '-', zone_minutes, -zone_minutes)) AS published_utc
FROM padded
