-- uses: billing_lines
SELECT
    id, segment,
    concat(
        id, ';', sid, ';', un, ';', an, ';', bn, ';', dir, ';', type, ';', starttime, ';',
        duration, ';', ivrdur, ';', recdur, ';', subtype, ';', handlerid, ';', tag, ';',
        region, ';', src_ip, ';', src_port, ';', dst_ip, ';', dst_port
    ) AS line
FROM billing_lines
