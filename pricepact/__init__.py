"""Special pricing agreements on Spark: customer eligibility, covered materials and costs."""
