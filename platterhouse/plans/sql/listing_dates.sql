SELECT report_date, listing_id, outlet_id, platform_id
FROM stg_listing JOIN date_spine ON report_date >= created_at::DATE
