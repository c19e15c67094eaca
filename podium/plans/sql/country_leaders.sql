-- The ten best-ranked countries of the country mart.
SELECT country_noc, total_medals, medal_rank FROM country_analytics WHERE medal_rank <= 10
