-- Locations with ids free of dashes and country codes spelt out.
SELECT * EXCLUDE (code) REPLACE (
    translate(cid, '-', '') AS cid,
    coalesce(
        MAP {'US': 'United States', 'USA': 'United States', 'DE': 'Germany', '': 'n/a'}[code],
        cntry,
        'n/a'
    ) AS cntry
)
FROM (SELECT *, upper(trim(cntry, ' ')) AS code FROM erp_loc_a101)
