-- uses: encoders
SELECT * EXCLUDE (population) FROM encoders WHERE population = 'buyers'
