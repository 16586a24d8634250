-- uses: silver_unit_items
SELECT character_id AS unit, item_name AS item, count(item_name) AS number_of_item_appearances
FROM silver_unit_items GROUP BY character_id, item_name
