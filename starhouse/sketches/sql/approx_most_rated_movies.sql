SELECT year(rating_date)::INT AS rating_year, movie_id,
       sum(count(*)) OVER (PARTITION BY rating_year)::BIGINT AS year_facts,
       count(*) AS facts_estimate
FROM fact_rating
GROUP BY rating_year, movie_id
QUALIFY 200 * facts_estimate >= year_facts
