"""Data mining and ML on the star schema: basket analysis, duplicate accounts, imputation and recommendations."""
