"""Models for menu appeal, meal demand, absence imputation, over-claim risk and peer groups."""
