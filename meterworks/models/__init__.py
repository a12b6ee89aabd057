"""Statistical models fitted on bills and consumption facts."""
