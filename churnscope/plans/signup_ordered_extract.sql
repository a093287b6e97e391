-- uses: base
SELECT * FROM base
