"""Business reports on revenue and taxpayers."""
