-- uses: first_email
SELECT * FROM first_email
