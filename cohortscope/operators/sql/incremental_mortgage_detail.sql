-- uses: mart_mortgage_detail
SELECT * FROM mart_mortgage_detail
