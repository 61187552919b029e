{{_described_trips}}
