SELECT return_key, version, region, assessment_year, count(*) OVER stratum AS stratum_size,
       stratum_size / ceil(stratum_size / 50) AS weight
FROM refresh_datamart
WINDOW stratum AS (PARTITION BY region, assessment_year)
QUALIFY row_number() OVER (stratum ORDER BY sha256('AUDIT:' || return_key || ':' || version)[:16],
                                            return_key, version) <= ceil(stratum_size / 50)
