"""Train and save Spark ML models, and apply them to every site."""
