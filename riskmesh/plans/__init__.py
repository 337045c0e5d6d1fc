"""Jobs and reports: DataFrame transformations and the steps that write their output."""
