"""classbook: operational analytics and bulk writes for an online tutoring school, on Apache Spark.

``classbook.plans.jobs`` holds the runnable jobs; ``classbook.operators`` the DataFrame operators they use.
"""
