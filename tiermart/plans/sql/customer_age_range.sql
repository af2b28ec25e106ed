SELECT
    min(birthdate) AS oldest_birthdate,
    CAST(year(DATE ':as_of') - year(min(birthdate)) AS INTEGER) AS oldest_age,
    max(birthdate) AS youngest_birthdate,
    CAST(year(DATE ':as_of') - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
