-- The crm.member snapshot rows with the cut position recorded before reading.
SELECT id, name, sex, age, email, balance, read_pos FROM member_snapshot
