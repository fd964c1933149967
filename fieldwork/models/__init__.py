"""Model jobs on MLlib: fitting, fold-in of new users, sweeps and batch scoring."""
