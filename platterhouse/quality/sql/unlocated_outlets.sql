SELECT DISTINCT outlet_id, NULL::DOUBLE AS outlet_latitude, NULL::DOUBLE AS outlet_longitude
FROM listing_dates ANTI JOIN stg_outlet USING (outlet_id)
