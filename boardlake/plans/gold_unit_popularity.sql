-- uses: silver_units
SELECT character_id AS unit, count(*) AS appearances FROM silver_units GROUP BY character_id
