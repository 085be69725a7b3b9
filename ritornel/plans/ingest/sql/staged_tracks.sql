SELECT * FROM (${described_tracks}) WHERE source_song_id <> '' AND len(performers) > 0
