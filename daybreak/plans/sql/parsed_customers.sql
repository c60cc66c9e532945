-- The raw customers with signup_time, which is null unless signup_date is a valid ISO date or time.
WITH parts AS (
    SELECT *,
           regexp_extract(
               trim(signup_date, ' '),
               '^([0-9]{4}-[0-9]{2}-[0-9]{2})'
               || '(?:[ T]((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)'
               || '(?:Z|([+-])([0-9]{2}):([0-5][0-9]))?)?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']
           ) AS part
    FROM shop_customers
)
SELECT * EXCLUDE (part),
       CASE WHEN part.day >= '0001' THEN
           try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP)
           - to_hours(coalesce(try_cast(part.sign || part.hours AS INTEGER), 0))
           - to_minutes(coalesce(try_cast(part.sign || part.minutes AS INTEGER), 0))
       END AS signup_time
FROM parts
