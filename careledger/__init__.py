"""A Spark data warehouse and analytics library for monthly outpatient healthcare claims."""
