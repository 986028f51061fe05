-- The place columns of a table that the including statement calls "placed".
SELECT
    line_id,
    lower(if(
        carrier IN ('VN VINAPHONE', 'VN Vietnamobile', 'VN MobiFone'),
        carrier[4:],
        coalesce(carrier, 'null')
    )) AS carrier,
    CASE
        WHEN length(state) <= 3 THEN coalesce(states.name, 'unknown')
        ELSE state.replace('Djong', 'Dong').replace('Djinh', 'Dinh').replace(' Province', '')
            .replace(' City', '').replace('Hanoi', 'Ha Noi').replace('Haiphong', 'Hai Phong')
            .replace('Djak', 'Dak')
    END AS state,
    CASE
        WHEN placed.country_code = 'Vietnam' THEN 'Viet Nam'
        WHEN length(placed.country_code) <= 2 THEN coalesce(countries.name, 'unknown')
        ELSE placed.country_code
    END AS country_code,
    if(length(region) <= 2, coalesce(continents.name, 'unknown'), region) AS region
FROM placed
LEFT JOIN geo_codes states
    ON states.kind = 'state' AND states.country_code = placed.country_code AND states.code = state
LEFT JOIN geo_codes countries
    ON countries.kind = 'country' AND countries.country_code = ''
    AND countries.code = placed.country_code
LEFT JOIN geo_codes continents
    ON continents.kind = 'continent' AND continents.country_code = '' AND continents.code = region
