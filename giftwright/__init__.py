"""giftwright: PySpark jobs that profile, clean and migrate a donor and alumni database into load tables."""
