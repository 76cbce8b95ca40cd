SELECT * FROM described_days
