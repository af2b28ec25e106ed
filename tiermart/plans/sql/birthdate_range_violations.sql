SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1900-01-01' OR bdate > DATE ':as_of'
