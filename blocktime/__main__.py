from blocktime.cli import main

main()
