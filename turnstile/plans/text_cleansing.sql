-- The people table's text columns without script blocks, markup tags or outer white space.
SELECT CAST(id AS BIGINT) AS id,
  regexp_replace(regexp_replace(regexp_replace(cedula, '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS cedula,
  regexp_replace(regexp_replace(regexp_replace(name, '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS name,
  regexp_replace(regexp_replace(regexp_replace(email, '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS email,
  regexp_replace(regexp_replace(regexp_replace(phone, '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS phone,
  regexp_replace(regexp_replace(regexp_replace(emergency_contact_name, '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS emergency_contact_name,
  regexp_replace(regexp_replace(regexp_replace(qr_code, '(?is)<script[^>]*>.*?</script\s*>', '', 'g'), '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS qr_code
FROM users
