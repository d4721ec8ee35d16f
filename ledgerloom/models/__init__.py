"""Models trained across all ledgers. Only model parameters are collected to the driver."""
