-- The profile rows whose nationality is the padded word British.
SELECT page_id, name, nationality, country_code, hobby FROM profiles WHERE nationality = 'British   '
