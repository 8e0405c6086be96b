SELECT * FROM stg_outlet WHERE latitude <> 0 OR longitude <> 0
