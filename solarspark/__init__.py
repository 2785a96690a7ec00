"""solarspark: Spark-native daily generation analytics for fleets of photovoltaic sites.

The library cleans and totals meter readings, selects and aligns solar forecasts, builds daily
weather and calendar features, labels each site-day as high or low output, and trains and
evaluates logistic-regression models on the result.  Every operator is a DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans the whole job and the work spreads
over the cluster with the data.
"""

__version__ = "0.1.0"
