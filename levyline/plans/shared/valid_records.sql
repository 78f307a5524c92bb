-- The valid records with their keys, their region and their content as one value.
WITH keyed AS (
    SELECT * REPLACE (('0x' || sha256('NRIC:' || nric)[:16])::UBIGINT::DECIMAL(20, 0) AS taxpayer_id),
           ('0x' || sha256(nric || ':' || assessment_year)[:16])::UBIGINT::DECIMAL(20, 0) AS return_key,
           ('0x' || sha256('GEO:' || postal_code)[:16])::UBIGINT::DECIMAL(20, 0) AS geo_id
    FROM validated_records
    JOIN sector_regions ON sector = postal_code[:2]
    WHERE is_valid
)
SELECT *,
       struct_pack(return_key, taxpayer_id, assessment_year, filing_date, annual_income, total_reliefs,
                   chargeable_income, cpf_contribution, foreign_income, tax_payable, tax_paid) AS content
FROM keyed
