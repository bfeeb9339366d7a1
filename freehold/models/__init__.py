"""Models trained with Spark MLlib and SQL. Predictive models also score rows outside their training set."""
