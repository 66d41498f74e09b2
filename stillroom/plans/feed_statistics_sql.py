"""DuckDB SQL equivalents of the exact feed statistics."""

from stillroom.plans.common_sql import lower_trimmed

VENDOR_RANGE_OVERLAP = f"""
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY maker) AS size
    FROM (SELECT DISTINCT vendor.mix_sid AS maker, {lower_trimmed("name")} AS product FROM flavor_feed)
    WHERE maker IS NOT NULL AND product <> ''
)
SELECT a.maker AS vendor_a, b.maker AS vendor_b, a.size AS names_a, b.size AS names_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS overlap
FROM ranges a JOIN ranges b ON a.product = b.product AND a.maker < b.maker
GROUP BY a.maker, b.maker, a.size, b.size HAVING shared >= 5 AND 3 * shared >= a.size + b.size"""
