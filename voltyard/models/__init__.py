"""Models trained on historical fleet data. Training and scoring both run on Spark."""
