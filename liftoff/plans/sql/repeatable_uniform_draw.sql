-- The two repeatable draws per stored key: MD5 prefix over 2^32 (DuckDB).
SELECT id,
       ('0x' || substr(md5('42:mass:' || id), 1, 8))::BIGINT / 4294967296::DOUBLE AS u_mass,
       ('0x' || substr(md5('42:delay:' || id), 1, 8))::BIGINT / 4294967296::DOUBLE AS u_delay
FROM stored_launches
