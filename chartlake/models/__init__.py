"""Models trained on Silver with Spark ML.

The predictive models train on the days before a cut-off and predict from the cut-off onwards.
Predictions are returned alongside actual outcomes, so every run is also a test on held-out data.
"""
