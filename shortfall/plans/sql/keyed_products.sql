SELECT p.*, d.din FROM products p LEFT JOIN din_spellings d ON d.spelling = p.drug_identification_number
