-- uses: pool_rows
SELECT id, src_ip, src_port, dst_ip, dst_port FROM pool_rows
