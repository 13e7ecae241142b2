-- uses: mappings
SELECT variable, code, label, source FROM mappings
