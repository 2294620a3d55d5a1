"""Model fitting and iterative estimation.

Row-level data stays in Spark. Only a bounded number of model parameters is collected to the driver.
"""
