SELECT
    item_nbr,
    family,
    array_to_string(
        [
            CASE
                WHEN NOT regexp_matches(family[i], '[\p{Lu}\p{Ll}\p{Lt}]') THEN family[i]
                WHEN regexp_matches(family[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]') THEN lower(family[i])
                ELSE upper(family[i])
            END
            FOR i IN generate_series(1, length(family))
        ],
        ''
    ) || ' SKU (' || item_nbr || ')' AS item_label,
    n_stores
FROM (SELECT item_nbr, family, count(DISTINCT store_nbr) AS n_stores FROM described_sales GROUP BY ALL)
