"""Small models fitted on all frames or players. Only parameters are collected to the driver."""
