-- uses: cleaned_records
SELECT r.id, r.un, r.type, d.account, d.contract
FROM cleaned_records r
LEFT JOIN (
    SELECT phone, nullif(un, '') AS account, nullif(contract, '') AS contract
    FROM un_data
    QUALIFY row_number() OVER (
        PARTITION BY phone ORDER BY nullif(un, '') NULLS LAST, nullif(contract, '') NULLS LAST
    ) = 1
) d ON d.phone = CASE WHEN r.type <> 6 THEN r.un END
