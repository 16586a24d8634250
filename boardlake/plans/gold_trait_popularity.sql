-- uses: silver_traits
SELECT name AS trait_name, count(name) AS number_of_trait_appearence
FROM silver_traits GROUP BY name
