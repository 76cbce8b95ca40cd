from stationmart.cli import main

main()
