SELECT
    id,
    [
        'store_nbr=' || store_nbr,
        'item_nbr=' || item_nbr,
        'family=' || family,
        'class=' || class,
        'perishable=' || perishable,
        'city=' || city,
        'state=' || state,
        'store_type=' || store_type,
        'cluster=' || cluster,
        'item_dayofweek=' || item_nbr || '_' || day_of_week,
        'store_item=' || store_nbr || '_' || item_nbr,
        'store_item_day=' || store_nbr || '_' || item_nbr || '_' || day_of_week,
        'family_dayofweek=' || family || '_' || day_of_week,
        'promo_item=' || item_nbr || '_' || promo_flag,
        'item_weekofyear=' || item_nbr || '_' || week_of_year
    ] AS tokens
FROM features_online
