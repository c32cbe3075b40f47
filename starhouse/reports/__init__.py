"""Rankings, time series and descriptive reports over the rating facts and the movie catalog."""
