"""Feature scaling, training, comparison and scoring for the Spark ML churn classifiers."""
