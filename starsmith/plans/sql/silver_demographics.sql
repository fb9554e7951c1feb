-- Demographics with no birth after the load day and one spelling per gender.
SELECT * REPLACE (
    if(bdate <= DATE '2026-01-01', bdate, NULL) AS bdate,
    coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
        'n/a'
    ) AS gen
)
FROM $demographics_by_customer_number
