-- uses: pool_rows
SELECT
    src_ip, dst_ip, count(*) AS records, count(*) FILTER (r.result <> 1280) AS failed,
    count(DISTINCT r.un) AS phones, count(DISTINCT src_port) AS src_ports
FROM pool_rows
JOIN cleaned_records r USING (id)
GROUP BY src_ip, dst_ip
