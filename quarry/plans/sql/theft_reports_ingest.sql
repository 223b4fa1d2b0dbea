-- Latest version per report with parsed local time and cleaned location.
SELECT report_id, case_number, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS occurred_at, year,
       upper(regexp_replace(location_description, '^\s+|\s+$', '', 'g')) AS location,
       description, arrest, domestic, beat, district, ward, latitude, longitude, updated_on,
       (count(DISTINCT updated_on) OVER (PARTITION BY report_id))::INT AS n_versions
FROM theft_reports
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1
