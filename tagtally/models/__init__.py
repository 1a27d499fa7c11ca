"""Models trained on earlier run years to impute missing values in the latest one."""
