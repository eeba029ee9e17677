-- uses: banded_users
SELECT account.id AS dim_user_id, gender, zip_code, age_group, job.name AS occupation
FROM banded_users AS account, occupations AS job
WHERE job.id = account.occupation_id
