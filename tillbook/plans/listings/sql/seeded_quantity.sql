SELECT line_no, ('0x' || left(md5('42:' || line_no), 12))::BIGINT % 5 + 1 AS quantity
FROM listings_raw
